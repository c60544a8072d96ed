"""Customer propensity and churn modelling on Spark, from monthly snapshots to published lists."""

__version__ = "0.1.0"
