"""Training, tuning, saving and applying classifiers with Spark MLlib."""
