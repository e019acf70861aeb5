"""DuckDB reference queries for the quality rule jobs. Document ids are assumed to be unique."""

from riskloom.llm.quality_rules import POLICIES

_LEDGER_CTES = r"""
    texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
    parts AS (
        SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM texts),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
    phrases AS (
        SELECT doc_id, place, word = lead(word) OVER onward AS stutters,
            [word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward,
                lead(word, 4) OVER onward] AS phrase
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (SELECT *, count(phrase[5]) OVER (PARTITION BY doc_id, phrase) > 1 AS repeated FROM phrases),
    covers AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS covered FROM repeats),
    word_counts AS (
        SELECT doc_id, count(*) FILTER (covered) AS covered, count(*) FILTER (stutters) AS stutters
        FROM covers GROUP BY doc_id),
    measured AS (
        SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
            length(regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
            len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(covered, 0) AS n_repeat_words, coalesce(stutters, 0) AS n_stutters,
            length(text) - length(regexp_replace(text, '[\p{L}\p{M}]+', '', 'g')) AS n_letters,
            len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
            len([line FOR line IN lines IF regexp_matches(line, '^[\s\x0B]*[-*•‣◦][\s\x0B]')]) AS n_bullet_lines,
            len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) AS n_ellipsis_lines
        FROM parts LEFT JOIN word_counts USING (doc_id)),
    ledger AS (
        SELECT *, list_sum(list_transform([
            n_words < 10,
            5 * n_repeat_words > n_words,
            10 * n_symbols > n_words,
            2 * n_dup_lines > n_lines,
            word_chars < 2 * n_words OR word_chars > 15 * n_words,
            5 * n_letters < 2 * word_chars,
            2 * n_capitals > n_letters,
            10 * n_stutters > 3 * n_words,
            10 * n_bullet_lines > 9 * n_lines,
            10 * n_ellipsis_lines > 3 * n_lines,
            n_words < 50,
            n_words > 100000
        ], lambda fails, place: fails::BIGINT << (place - 1)))::BIGINT AS failure_bits
        FROM measured)
"""

_POLICY_RULES = ", ".join(
    f"('{policy.version}', {policy.mask}, '{rule.name}', {1 << rule.bit})"
    for policy in POLICIES
    for rule in policy.rules
)

RULE_VERDICTS = f"""
    WITH {_LEDGER_CTES}
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        failure_bits % (1 << 2) > 0 AS base_failed, failure_bits % (1 << 10) = 0 AS kept, failure_bits
    FROM ledger
"""

RULE_ABLATIONS = f"""
    WITH {_LEDGER_CTES},
    judged AS (
        SELECT policy, rule, n_words, (failure_bits & mask) = 0 AS passes, (failure_bits & flag) > 0 AS fails,
            (failure_bits & (mask - flag)) = 0 AS passes_others
        FROM ledger, (VALUES {_POLICY_RULES}) rules(policy, mask, rule, flag))
    SELECT policy, rule, count(*) FILTER (passes) AS kept, count(*) FILTER (fails) AS failed,
        count(*) FILTER (fails AND passes_others) AS regained,
        coalesce(sum(n_words) FILTER (fails AND passes_others), 0)::BIGINT AS regained_words
    FROM judged GROUP BY policy, rule
"""
