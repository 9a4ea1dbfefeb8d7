"""The jobs.

A job takes a session and the folder of its inputs, and returns its result as a DataFrame. One that
stores tables also takes ``out_dir``, by default a new folder under the cluster's shared folder.
Beside each job stand its steps as functions of DataFrames, for use on other inputs.
"""
