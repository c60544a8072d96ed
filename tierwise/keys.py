"""Key columns shared across tables.

Throughout the package, ``y`` is the binary label (0 or 1), ``score`` is the predicted probability that it is 1,
and ``tier`` is a score bucket, with tier 1 holding the highest scores.
"""

PANEL_KEY = ("customer_id", "yyyymm")
MODEL_KEY = ("product", "segment")
MODEL_MONTH_KEY = (*MODEL_KEY, "yyyymm")
LIST_KEY = (*MODEL_KEY, "snap_date")
