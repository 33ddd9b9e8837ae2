"""surveylens: Spark jobs for a health and lifestyle survey.

Cleans and recodes survey answers, reports segment means and within-group
shares, builds model features, trains and evaluates a random forest of weight
level with MLlib, and validates and scores prediction requests, in batch and
as streams.
"""

__version__ = "0.1.0"
