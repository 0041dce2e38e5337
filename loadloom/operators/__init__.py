"""DataFrame transformations that turn meter lines into the feature table and its reports."""
