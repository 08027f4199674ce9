"""DataFrame -> DataFrame operators of the map, the store and the topic bridge."""
