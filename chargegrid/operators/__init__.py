"""DataFrame-to-DataFrame transformations, independent of where their input is stored."""
