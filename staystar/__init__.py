"""staystar: a Spark warehouse for monthly short-term-rental listing extracts.

Raw CSV extracts are typed, cleaned and deduplicated, kept as type 2
dimension history, resolved into a monthly listing fact, summarised into
KPI marts and related to census demographics.  Every step is a function
from DataFrames to a DataFrame; ``staystar.plans.jobs`` runs them over a
folder of raw tables.
"""

__version__ = "0.1.0"
