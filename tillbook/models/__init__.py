"""Models trained on sales history to impute missing values and validate incoming data."""
