"""Named jobs over the raw tables. Each takes ``(spark, base_dir)`` (plus keyword parameters with
defaults) and returns a lazy ``DataFrame``; nothing is collected to the driver."""
