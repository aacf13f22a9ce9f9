"""Pipeline jobs. Each reads its input tables, runs one pipeline step and writes its outputs.

Jobs are idempotent: rerunning one after an interruption produces the same outputs.
"""
