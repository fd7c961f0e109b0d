"""Predefined plans for running each job on a directory of tables.

Each plan is a function of ``(spark, data_dir)`` that runs its job to completion and returns the
result, with binary values as uppercase hex. Plans that write also accept a ``work_dir`` for output
and checkpoints. When rerun with the same ``work_dir``, a streaming job resumes and a batch job
overwrites its output. The default is a new directory under ``spark.checkpoint.dir`` that is deleted
when the application exits.
"""
