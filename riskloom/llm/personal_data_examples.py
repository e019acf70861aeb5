"""Labelled sentences for bootstrapping the PII tagger. All values are synthetic.

In a template, ``#`` stands for a digit, ``a`` for a word, ``A`` for a capitalized word and ``h`` for a
hexadecimal digit. Braces hold ``|``-separated alternatives, in which only ``#`` is expanded.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import create_small_dataframe

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

_STREET = "{Street|Avenue|Road|Lane|Drive|Boulevard|Ave|Rd}"

# Maps each PII kind to its value templates and the cue words that may precede a value.
_PII_TEMPLATES = {
    "email": (
        (
            "a@a.a",
            "a.a@a.a",
            "a.##@a#.a.a",
            "A_A@a-a.a",
            "a##@a.a.a",
            "a[{at}]a.a",
            "a({at})a.a",
            "a.a({at})a.a",
        )
        + (
            "a [{at}] a [{dot}] a",
            "a.a [{at}] a [{dot}] a",
            "a ({at}) a ({dot}) a",
            "a [{at}] a.a",
        ),
        ("", "", "{email|Email:|mail|contact}"),
    ),
    "ip": (
        (
            "{#|##|###}.{##|###}.{#|##|###}.{#|##|###}",
            "hhhh:hhhh:hhhh:hhhh:hhhh:hhh:hhhh:hhhh",
            "hhhh:hhh::hhhh:hhh",
        ),
        ("", "", "{IP|ip:|host|address}"),
    ),
    "card": (
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
        ("", "", "{card|Card:|Visa}"),
    ),
    "phone": (
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ## #### ####",
            "#-###-###-####",
        ),
        ("", "", "{call|phone|Phone:|Tel.|mobile|Fax:}"),
    ),
    "identity": (("###-##-####",), ("", "{SSN|SSN:|ssn|number}")),
    "address": (
        (f"{{#|##|###|####}} A {_STREET}", f"{{##|###}} A A {_STREET}"),
        ("", "{at|to|Address:}"),
    ),
    "name": (("A", "A A", "A A", "A A-A"), ("{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs}",)),
}

# Hard negatives: values that resemble PII but are not.
_NON_PII_NUMBER_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "##########",
        "#.#",
        "#.#.#",
        "#.##.#",
        "##.##",
        "##%",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "##-##",
        "###-###",
        "(####)",
        "(##)",
    ),
    *(
        "$#,###.##",
        "#,###,###",
        "###-#-##-######-#",
        "#### ####",
        "## ## ##",
        "## A ####",
        "## A A",
        "A ##, ####",
    ),
    *(
        "a=" + "h" * 18,
        'a = "' + "h" * 40 + '"',
        "h" * 32,
        "{ID}##{K}#{ZQ}###",
        "{https}://a.a.a/a/####",
        "# A",
    ),
    *("{CC BY-SA} #.#", "{version} #.#"),
)
_NON_PII_WORD_TEMPLATES = (
    *(
        "A A",
        "A A A A A A A A",
        "A. A",
        "a. A",
        "A-A",
        "a-a",
        "a'a",
        "(a)",
        "[a]",
        "a.a",
        "@a",
        "a,a a,a a,a a;a",
    ),
    *(
        "{at|call|mail|card|phone|number|address|contact|host|dot|road|drive|street|mobile|email}",
        "{at} a.a",
    ),
    *(
        "{At|at}. A",
        "{At|at} A A",
        "{Call|Mail|Road|Drive|Card|Host}. A",
        "{At At At At|at at at at|dot dot dot}",
    ),
    *(
        f"a A {_STREET}",
        "a {-|/|&|=|+} a",
        "a | a | a",
        "a{***|%%%|&&&|!!|...}",
        "{OK|NASA|STOP!!|AT. IT}",
    ),
)

# Maps each cue word to its group. The tagger uses these as lexical features in addition to word shape.
CUE_WORDS = {
    word: group
    for group, words in {
        "title": "mr mrs ms dr prof",
        "street": "street avenue road lane drive boulevard ave rd",
        "phone": "call phone tel mobile fax",
        "email": "email mail contact",
        "ip": "ip host",
        "card": "card visa",
        **{word: word for word in ("at", "dot", "ssn", "version", "address")},
    }.items()
    for word in words.split()
}


def create_examples_df(
    spark: SparkSession, sentences: int = 3000, seed: int = 0
) -> DataFrame:
    return create_small_dataframe(
        spark, generate_synthetic_examples(sentences, seed), EXAMPLE_SCHEMA
    )


def generate_synthetic_examples(
    sentences: int, seed: int
) -> list[tuple[str, list[dict]]]:
    """Generate sentences of random words, non-PII numbers and PII values, each with its labelled PII spans."""
    rng = random.Random(seed)
    examples = []
    for _ in range(sentences):
        text, spans = "", []
        template_groups = (
            ("a", "a", "a a", "A"),
            _NON_PII_WORD_TEMPLATES,
            _NON_PII_NUMBER_TEMPLATES,
            _PII_TEMPLATES,
        )
        for group in rng.choices(template_groups, (8, 3, 2, 3), k=rng.randint(1, 9)):
            if group is _PII_TEMPLATES:
                kind = rng.choice(list(_PII_TEMPLATES))
                value, prefix = (
                    _fill_template(rng.choice(templates), rng)
                    for templates in _PII_TEMPLATES[kind]
                )
                text += f"{prefix} ".lstrip()
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
                text += value
            else:
                text += _fill_template(rng.choice(group), rng)
            # Follow a name with a lowercase word, since a capitalized one would look like part of the name.
            separator = (
                _fill_template(" a ", rng)
                if group is _PII_TEMPLATES and kind == "name"
                else " "
            )
            text += rng.choices((separator, ". ", ", "), (8, 1, 1))[0]
        examples.append((text.rstrip(), spans))
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[1]:
            return rng.choice(match[1].split("|"))
        if match[0] == "h":
            return rng.choice("0123456789abcdef")
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        return word.capitalize() if match[0] == "A" else word

    return re.sub(
        "#",
        lambda _: rng.choice(string.digits),
        re.sub(r"\{([^}]+)\}|[aAh]", expand_placeholder, template),
    )
