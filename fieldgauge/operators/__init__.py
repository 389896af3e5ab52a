"""DataFrame-to-DataFrame transformations. None of them reads from or writes to a storage path of its own."""
