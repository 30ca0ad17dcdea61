"""DataFrame-to-DataFrame transformations. They do not depend on input paths or write results."""
