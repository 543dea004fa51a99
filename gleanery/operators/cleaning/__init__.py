"""Clean tables: infer types, deduplicate rows, impute missing values, clip outliers and encode categorical columns."""
