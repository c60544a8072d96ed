"""Date and product settings for the scoring cycle used by the built-in queries."""

import datetime as dt

from tierwise.plans.workspace import Run
from tierwise.products import catalogue

FIRST_MONTH = 202403
BACKTEST_MONTH = 202512
SCORING_MONTH = 202603
LOADING_MONTH = 202604

CYCLE_DATE = dt.date(2026, 3, 27)
RUN = Run(dt.datetime(2026, 4, 30, 12, 0))

CATALOGUE = catalogue(SCORING_MONTH)
PRODUCTS = tuple(CATALOGUE.values())
MARKETING_PRODUCTS = tuple(product for product in PRODUCTS if product.is_marketing)
