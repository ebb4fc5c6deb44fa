"""Numerical kernels for operations that Spark SQL cannot express: recursions, small linear solves and gradients.

Each kernel is vectorised over an Arrow batch of series. The DataFrame code in ``morrowcast.models``
selects the models and training data, and handles the results.
"""
