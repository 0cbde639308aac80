"""DataFrame transformations for analysing address files and their change history."""
