"""Small models trained on the change log. Feature extraction, training and scoring run on Spark."""
