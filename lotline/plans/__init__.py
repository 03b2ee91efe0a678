"""The real-estate jobs, by area.

In each area, `jobs` holds functions of a session and a dataset folder. They only connect
inputs and outputs; the work is in the modules beside them, which take and return DataFrames.
"""
