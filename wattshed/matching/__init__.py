"""Entity resolution for vehicle listings and names, and nearest-neighbour search for competing vehicles."""
