"""DataFrame-to-DataFrame transformations. They depend on column names, but not on paths or the current time."""
