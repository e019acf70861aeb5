"""DataFrame transformations and the ``fit_*`` functions that learn their parameters."""
