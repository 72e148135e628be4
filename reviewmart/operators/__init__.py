"""DataFrame transformations that are independent of storage paths and avoid task skew from hot keys."""
