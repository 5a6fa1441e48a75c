"""DataFrame operators shared by the batch plans, the streams and the models.

The data may be heavily skewed towards one satellite, poller or second, so no operator here sends
all rows of a key to a single task.
"""
