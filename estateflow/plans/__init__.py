"""Named jobs that compose the operators over the parcel, record and lookup tables."""
