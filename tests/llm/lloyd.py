"""Reference k-means (Lloyd's algorithm) using Python integers and brute-force nearest-centroid search."""


def nearest(vector: list[int], centres: list[list[int]]) -> tuple[int, int]:
    """Return the index of the nearest centroid and its squared distance. Ties go to the lowest index."""
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centre, strict=True))
        for centre in centres
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(
    vectors: list[list[int]], centres: list[list[int]], rounds: int
) -> list[list[int]]:
    for _ in range(rounds):
        clusters = [[] for _ in centres]
        for vector in vectors:
            clusters[nearest(vector, centres)[0]].append(vector)
        centres = [
            [sum(column) // len(cluster) for column in zip(*cluster)] or centre
            for cluster, centre in zip(clusters, centres)
        ]
    return centres
