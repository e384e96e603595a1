"""The account-database jobs, composed from the generic operators."""
