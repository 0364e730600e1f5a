"""Data sources and sinks: schemas, folders, CSV logs, the warehouse and the change topic."""
