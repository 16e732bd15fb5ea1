"""The rating and pricing jobs, built as lazy DataFrame plans."""
