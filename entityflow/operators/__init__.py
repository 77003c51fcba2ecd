"""DataFrame-to-DataFrame operators over records, keys, scripts, links and replicas."""
