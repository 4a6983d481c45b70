"""Multi-step jobs that take DataFrames, write tables to a ``JobOutput`` and may send POST requests.

Every job can be resumed by rerunning it with the same output; POSTs that are already logged are
not repeated. Returned DataFrames read from the job's tables, so evaluating them sends no requests.
"""
