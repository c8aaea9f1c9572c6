"""The life-insurance preset, end-to-end jobs and the query entry points."""
