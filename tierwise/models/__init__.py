"""Training, screening, tuning and persistence of boosted-tree classifiers on MLlib."""
