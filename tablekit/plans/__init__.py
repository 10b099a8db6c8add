"""The queries and jobs of tablekit, one function of (spark, data_dir) each.

Each function reads the tables it needs from data_dir and returns a
DataFrame; jobs that change tables also write the new versions under the
session's shared folder before returning the rows they affected. Where SQL
can state a query's answer, the SQL sits beside the function as a constant
named after what it computes.
"""
