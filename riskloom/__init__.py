"""Credit-risk scoring on Spark: compute one score per applicant from applications and credit histories."""

__version__ = "0.1.0"
