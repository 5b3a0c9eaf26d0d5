"""DataFrame transformations for the extract, build and report stages."""
