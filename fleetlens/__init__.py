"""fleetlens: telemetry analytics for a fleet of database server instances.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own functions, so Catalyst plans, prunes and distributes the work.  Snapshot
operators work on every capture of every instance at once: the capture key
``(instance_name, collected_at)`` is part of each join, grouping and top-k.
"""

__version__ = "0.1.0"
