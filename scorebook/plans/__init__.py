"""Batch jobs that read inputs, apply operators, then validate and publish the result.

A job takes a :class:`scorebook.plans.workspace.Workspace` and keyword options, and returns a
:class:`scorebook.plans.workspace.JobResult`.
"""
