"""tripmart: a taxi-trip warehouse built on Spark DataFrames.

Monthly trip deliveries are landed, validated by declarative business rules, loaded into a
star schema (trip facts plus zone, date, time, payment and rate dimensions), audited,
reported on, and used to train and apply a gradient-boosted fare model. Every step is a
function from DataFrames to a DataFrame, so Catalyst plans each job as a whole.
"""

__all__ = ["schemas", "session"]
