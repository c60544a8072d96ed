"""Clean stored scores, which can contain duplicate rows, invalid scores and unknown labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.scores import is_valid_score
from tierwise.keys import MODEL_MONTH_KEY


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Set invalid probabilities to null and deduplicate by model, month, customer and score."""
    score = F.when(is_valid_score(F.col("score")), F.col("score"))
    return scores.select(
        *MODEL_MONTH_KEY, "customer_id", score.alias("score")
    ).distinct()


def valid_scores(scores: DataFrame) -> DataFrame:
    """Return the distinct rows whose score is a valid probability."""
    return (
        scores.filter(is_valid_score(F.col("score")))
        .select(*MODEL_MONTH_KEY, "customer_id", "score")
        .distinct()
    )


def labelled_scores(scores: DataFrame) -> DataFrame:
    """Return the distinct rows usable for backtesting: those with a valid probability and a known label."""
    is_usable = is_valid_score(F.col("score")) & F.col("y").isin(0, 1)
    return (
        scores.filter(is_usable)
        .select(*MODEL_MONTH_KEY, "customer_id", "score", "y")
        .distinct()
    )
