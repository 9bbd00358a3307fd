"""Tillhouse: a retail lakehouse on Spark, from landed files to a tested star schema."""
