"""Model training, oversampling and scoring on MLlib and DataFrames."""
