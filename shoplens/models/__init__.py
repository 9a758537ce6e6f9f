"""Models trained on the user and purchase tables. Training and scoring both run on Spark."""
