"""Ready-to-run jobs: each takes a session and the folder of tables.

``postings`` holds the jobs over the postings snapshot, ``clusters`` the
k-means jobs, ``exports`` the end-to-end pages over folders of CSV exports,
and ``hirelens.streaming.feed`` the jobs over newly arrived postings.
"""
