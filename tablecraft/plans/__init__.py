"""Analytics jobs over the retail tables (HR, sales, clickstream, ledger, sensors, trips, posts, logs
and the order/part catalogue). Each job takes (spark, folder) and returns a DataFrame; its reference
SQL, where the result can be stated in SQL, sits beside it as a constant."""
