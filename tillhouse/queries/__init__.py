"""Each job as a function that takes a SparkSession and a delivery directory and returns a DataFrame.

Jobs that persist tables write to a fresh scratch directory here, so these functions leave existing
data untouched and are safe for trying a job on a delivery. To persist their output, use the
underlying modules or the command line.
"""
