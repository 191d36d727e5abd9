"""Runnable jobs, by domain. Each takes a session and a data directory and returns a DataFrame.

Jobs that write output also take ``output_dir``. The ``steps`` modules run individual job steps over
full tables so their results can be inspected. A ``.sql`` file with the same name as a job contains
the equivalent SQL query; see ``shelftalk.statements``.
"""
