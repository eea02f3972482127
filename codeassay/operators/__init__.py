"""DataFrame-to-DataFrame transformations. Callers are responsible for paths and outputs."""
