"""DataFrame-to-DataFrame steps of the study; each suits ``DataFrame.transform``."""
