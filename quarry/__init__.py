"""quarry: tabular analyses of retail, staff, survey, book, health, insurance,
vehicle and store data, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``    -- declared table schemas, readers, CSV ingestion,
                    idempotent table writers.
* ``functions``  -- column expressions (exact rounding, integer percentages,
                    completed years, labels).
* ``operators``  -- reusable DataFrame operators: cleaning, statistics,
                    quantiles, ranking, distributions, constraint checks,
                    merge-by-key, classification.
* ``plans``      -- the analyses themselves, one module per subject, plus the
                    end-to-end report jobs.
* ``streaming``  -- Structured Streaming ingestion and running aggregates.
"""

__version__ = "0.1.0"
