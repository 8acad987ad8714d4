"""``DataFrame -> DataFrame`` transformations, lazy unless documented otherwise."""
