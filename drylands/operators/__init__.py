"""Table operators: ``DataFrame -> DataFrame`` building blocks of every job."""
