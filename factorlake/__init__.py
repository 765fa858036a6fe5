"""factorlake: receivables-finance reconciliation and borrowing-base jobs on Spark.

A fund that advances cash against insurance commissions needs, every day, to
know which expected commission instalments were paid, what is still owed,
how much it may lend against each credit facility, and which items need a
human look.  This package expresses that work as DataFrame transformations:

* ``sources``    -- reading and writing feeds, layers, CSV reports and JDBC tables
* ``functions``  -- column expressions (memo parsing, money rounding, ageing ...)
* ``operators``  -- reusable DataFrame steps (staging, key validation,
                    skew-safe joins, one-to-one matching)
* ``plans``      -- the business jobs (reconciliation, borrowing base,
                    exceptions, audit, reports, daily runs)
* ``streaming``  -- Structured Streaming ingestion and matching
* ``jobs``       -- one function per job taking ``(spark, tables_folder)``

Two rule sets exist side by side.  The *coded* rules reproduce the legacy
SQL pipeline exactly, defects included, so its figures can be compared
with ours.  The *documented* rules implement what the business actually
asked for (one-to-one matching, concentration caps per insurer, complete
exception lists) and are the ones to lend against.
"""

__all__ = ["schemas"]
