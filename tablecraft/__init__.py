"""tablecraft: reusable PySpark DataFrame operators and the analytics jobs built from them.

Subpackages:
  functions  - column expressions (text normalisation, rounding, date parsing, masking)
  operators  - parameterised DataFrame -> DataFrame operators (joins, ranking, windows, ...)
  sources    - readers, writers and table layouts (CSV, JSON, upsert and summary tables)
  plans      - the analytics jobs, bound to the retail tables, each beside its reference SQL
  streaming  - Structured Streaming versions of the jobs that must run continuously
"""

__version__ = "0.1.0"
