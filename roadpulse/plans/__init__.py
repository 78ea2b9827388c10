"""Complete analyses composed from operators, with the SQL that states their results."""
