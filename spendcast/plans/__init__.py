"""Multi-stage pipelines. When rerun with the same output directory, each resumes after its last completed stage."""
