"""Win and point-margin models, fitted and scored on Spark."""
