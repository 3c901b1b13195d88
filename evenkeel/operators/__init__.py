"""DataFrame transformations, keyed by symbol or portfolio so that a single job processes all of them."""
