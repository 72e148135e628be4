"""Pipeline jobs that read inputs, chain operators, publish outputs and report their results."""
