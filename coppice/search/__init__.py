"""Decision tree hyperparameter tuning: grid search, random search, adaptive search and trial evaluation."""
