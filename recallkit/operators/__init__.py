"""DataFrame-to-DataFrame operators: versions, units, upserts, marks, language and report."""
