"""Tables updated incrementally, one load at a time. A job rerun on the same output directory resumes its progress."""
