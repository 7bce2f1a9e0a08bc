"""DataFrame operators: newest row per key and the cleaning steps, counts
and rates for reports, distance joins on the sphere, connected components."""
