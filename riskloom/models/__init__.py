"""Models over named numeric columns: random forests with hyperparameter tuning, logistic and kernel regression."""
