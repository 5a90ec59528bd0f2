"""Queries and jobs over a folder of tables, composed from the operators.

Every public function here takes ``(spark, folder)`` and returns a
DataFrame; jobs that store tables write under the session's checkpoint
folder.
"""
