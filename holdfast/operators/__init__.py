"""DataFrame transformations and the models fitted on DataFrames."""
