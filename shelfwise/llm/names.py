"""Word lists by which personal names are recognized in English, French, German, Spanish and Russian texts."""

# Given names by script and gender. A name counts for the first list that has it.
GIVEN_NAMES = {
    "latin female": """
        Abigail Adela Adriana Agathe Agnes Agnès Aileen Alejandra Alexandra Alexis Alice Alicia Alina Aline Alison
        Amanda Amber Amelia Amélie Amy Ana Anaïs Andrea Angela Ángela Angelika Anita Anja Anke Ann Anna Anne Annette
        Annie Antje Antonia Ariane Ashley Astrid Audrey Aurélie Ava Barbara Bárbara Beate Beatrice Béatrice Beatriz
        Becky Belén Bernadette Bettina Betty Beverly Birgit Blanca Brenda Brigitte Britta Brittany Camila Camille
        Candice Carla Carmen Carol Carole Carolina Caroline Carolyn Catalina Catherine Cathy Cecilia Cécile Céline
        Chantal Charlotte Chelsea Cheryl Chloe Chloé Christa Christelle Christiane Christina Christine Cindy Claire
        Clara Claudia Clémence Concepción Consuelo Corinne Cornelia Courtney Cristina Crystal Cynthia Dagmar Daniela
        Danielle Deborah Debra Delphine Denise Diana Diane Dolores Donna Dora Doris Dorothea Dorothy Edith Eileen
        Elena Elisa Elisabeth Élisabeth Élise Elizabeth Elke Ella Ellen Élodie Eloise Elsa Elvira Emilia Emily Emma
        Erica Erika Esperanza Estelle Esther Eva Evelyn Fabienne Fatima Florence Franziska Françoise Frida Gabriela
        Gabriele Gabrielle Geneviève Gerda Gertrud Gina Gisela Gloria Greta Guadalupe Gudrun Hannah Hanna Heather
        Heidi Heike Helen Helena Helene Hélène Helga Henriette Hildegard Ilona Ilse Imke Inés Inès Inge Ingeborg
        Ingrid Irene Irène Iris Irma Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jeanne
        Jennifer Jenny Jessica Jill Joan Joanna Johanna Josefina Josephine Joséphine Joyce Juana Judith Judy Julia
        Juliana Julie Juliette Jutta Karen Karin Karina Katharina Katherine Kathleen Kathrin Kathryn Katie Katja
        Kelly Kerstin Kimberly Kirsten Kristin Laetitia Lara Laura Lauren Laurence Lea Léa Lena Leonie Leonor Leticia
        Lieselotte Lina Linda Lisa Lola Louise Lucía Lucia Lucie Lucy Luisa Luise Lydia Madeleine Magdalena Manon
        Manuela Marcela Margaret Margarita Margot Marguerite María Maria Marianne Marie Marilyn Marina Marion Marisol
        Marlene Marta Martha Martina Martine Mary Mathilde Megan Melanie Mélanie Melissa Mercedes Mia Michaela Michelle
        Mireille Mónica Monica Monika Monique Montserrat Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Noelia
        Nora Nuria Océane Odile Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Rachel Ramona Raquel Rebecca
        Regina Renate Rita Roberta Rocío Rosa Rosario Rosemary Ruth Sabine Sabrina Samantha Sandra Sandrine Sara Sarah
        Sharon Sheila Shirley Sigrid Silke Silvia Simone Sofía Sofia Solange Sonia Sonja Sophia Sophie Stefanie
        Stella Stephanie Stéphanie Susan Susana Susanne Suzanne Svenja Sylvie Tamara Tanja Tatiana Teresa Theresa
        Thérèse Tiffany Tina Ulrike Ursula Ute Valentina Valeria Valerie Valérie Vanessa Vera Verónica Veronica
        Veronika Véronique Victoria Viktoria Virginia Virginie Viviane Wendy Yolanda Yvette Yvonne Zoe Zoé
    """,
    "latin male": """
        Aaron Adam Adolfo Adrian Adrián Adrien Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfonso
        Alfred Alfredo Álvaro Andreas Andrés André Andrew Ángel Anthony Antoine Anton Antonio Armando Arnaud Arnold
        Arthur Arturo Austin Axel Baptiste Bastien Benedikt Benjamin Benoît Bernard Bernd Bernhard Bertrand Björn
        Boris Bradley Brandon Brian Bruce Bruno Bryan Carl Carlos Cédric César Charles Christian Christoph Christophe
        Christopher Claude Clemens Clément Craig Cristian Cyril Damien Daniel Darren David Dennis Derek Detlef Didier
        Diego Dieter Dietmar Dirk Dominik Dominique Donald Douglas Dylan Eduardo Edgar Édouard Edward Edwin Emilio
        Emmanuel Emiliano Enrique Eric Éric Erik Ernesto Erwin Esteban Étienne Ethan Eugene Eugène Fabian Fabien
        Fabrice Federico Felipe Felix Félix Ferdinand Fernando Florian Francis Francisco Franck François Frank Franz
        Fred Frédéric Frederick Friedrich Fritz Gabriel Gary Gaston Geoffrey George Georg Georges Gérard Gerald
        Gerardo Gerhard Gilles Gonzalo Gordon Grégory Gregory Guido Guillaume Guillermo Gunther Günter Günther Gustav
        Gustavo Guy Hans Harald Harold Harry Hartmut Hector Héctor Heiko Heinrich Heinz Helmut Henri Henry Herbert
        Hermann Holger Horst Howard Hubert Hugo Ian Ignacio Ingo Isaac Ismael Iván Jack Jacob Jacques Jaime Jakob
        James Jan Jason Javier Jean Jeffrey Jens Jérémy Jeremy Jérôme Jesse Jesús Jim Joachim Joaquín Jochen Joe Joel
        Joël Johann Johannes John Jonas Jonathan Jordan Jordi Jorge Jörg José Josef Joseph Joshua Juan Jules Julian
        Julián Julien Julio Jürgen Justin Kai Karl Karsten Keith Kenneth Kevin Klaus Konrad Kurt Kyle Lars Larry
        Laurent Lawrence Leo Leon Léon Leonardo Leonhard Loïc Lothar Louis Luc Lucas Ludovic Ludwig Luis Lukas Lutz
        Manfred Manuel Marc Marcel Marco Marcos Marcus Mariano Mario Marius Mark Markus Martin Martín Mathieu Matthew
        Matthias Matthieu Mauricio Max Maxime Maximilian Michael Michel Miguel Mike Mohamed Moritz Nathan Nicholas
        Nicolas Nicolás Niklas Nils Noah Norbert Norman Olaf Oliver Olivier Óscar Oscar Otto Pablo Pascal Patrice
        Patrick Patricio Paul Pedro Peter Philip Philipp Philippe Phillip Pierre Quentin Rafael Rainer Ralf Ralph
        Ramón Raphael Raphaël Raúl Raymond Reinhard Rémi René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf
        Romain Roman Ronald Rubén Rudolf Rüdiger Russell Ryan Salvador Samuel Santiago Scott Sean Sébastien Sebastian
        Sebastián Sergio Serge Siegfried Simon Stefan Stephan Stéphane Stephen Steve Steven Sven Sylvain Tadeo Terry
        Théo Theodor Theodore Thibault Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Torsten Travis Tyler
        Udo Ulrich Uwe Valentin Vicente Víctor Victor Viktor Vincent Volker Walter Werner Wilhelm William Winfried
        Wolfgang Xavier Yann Yannick Yves Zachary
    """,
    "cyrillic female": "Алла Анастасия Анна Валентина Вера Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария"
    " Надежда Наталья Нина Ольга Светлана Софья Тамара Татьяна Юлия",
    "cyrillic male": "Александр Алексей Анатолий Андрей Антон Борис Виктор Владимир Григорий Денис Дмитрий Евгений Иван"
    " Игорь Константин Максим Михаил Николай Олег Павел Пётр Роман Сергей Юрий",
}

# In texts of these names' language people have two family names.
SPANISH_NAMES = frozenset("""
    Adela Adolfo Adrián Alejandra Alejandro Alfonso Alfredo Ana Andrés Álvaro Ángel Ángela Antonio Armando Arturo Bárbara
    Beatriz Belén Blanca Camila Carlos Carmen Catalina César Concepción Consuelo Cristina Diego Dolores Eduardo Elena
    Emiliano Emilio Enrique Ernesto Esperanza Esteban Federico Felipe Fernando Francisco Gabriela Gerardo Gonzalo
    Guadalupe Guillermo Gustavo Héctor Ignacio Inés Isabel Ismael Iván Jaime Javier Jesús Joaquín Jordi Jorge José
    Josefina Juan Juana Julián Julio Leonor Leticia Lucía Luis Luisa Manuel Manuela Marcela Marcos Margarita María
    Mariano Marisol Marta Martín Mauricio Mercedes Miguel Mónica Montserrat Natalia Nicolás Noelia Nuria Óscar Pablo
    Patricio Pedro Pilar Rafael Ramón Raquel Raúl Ricardo Roberto Rocío Rodrigo Rosa Rosario Rubén Salvador Santiago
    Sebastián Sergio Sofía Susana Tadeo Teresa Tomás Verónica Vicente Víctor Yolanda
""".split())

# Frequent family names that are hardly ever other words, so that they show a full name after any capitalized word.
FAMILY_NAMES = frozenset("""
    Adams Allen Anderson Bailey Baker Bennett Brooks Campbell Carter Clark Collins Cooper Davies Davis Edwards Evans
    Fisher Foster Garcia Gonzalez Griffin Hamilton Harris Harrison Henderson Hernandez Hughes Jackson Jenkins Johnson
    Jones Kelly Kennedy Lewis Lopez Martinez McDonald Miller Mitchell Moore Morgan Morris Murphy Nelson Nguyen O'Brien
    O'Connor Parker Patel Patterson Perez Peterson Phillips Ramirez Reynolds Richardson Roberts Robinson Rodriguez
    Rogers Sanchez Sanders Simmons Singh Smith Stewart Sullivan Taylor Thompson Torres Turner Walker Watson Williams
    Wilson Wright
    Bertrand Blanchard Bonnet Boucher Bourgeois Chevalier Dubois Dufour Dupont Durand Dupuis Fontaine Fournier Garnier
    Gauthier Girard Guérin Lambert Lefebvre Lefèvre Legrand Lemaire Leroy Marchand Mercier Moreau Morel Perrin Renaud
    Rousseau Roussel Roux Vasseur
    Bauer Baumann Becker Bergmann Böhm Braun Dietrich Engel Fischer Fuchs Graf Haas Hartmann Heinrich Herrmann Hoffmann
    Hofmann Huber Jäger Kaiser Keller Koch Köhler König Kraus Krause Krüger Kühn Lehmann Maier Mayer Meier Meyer Möller
    Müller Neumann Pfeiffer Richter Schäfer Schmid Schmidt Schmitt Schmitz Schneider Scholz Schreiber Schröder Schubert
    Schulte Schulz Schulze Schumacher Schuster Schwarz Seidel Vogel Vogt Wagner Weber Weiß Werner Winkler Zimmermann
    Aguilar Alonso Álvarez Castillo Castro Díaz Domínguez Fernández Flores García Gil Gómez González Gutiérrez Hernández
    Herrera Jiménez López Martínez Medina Méndez Molina Morales Moreno Muñoz Navarro Núñez Ortega Ortiz Peña Pérez
    Ramírez Ramos Rodríguez Romero Rubio Ruiz Sánchez Suárez Vargas Vázquez Velázquez
    Васильев Васильева Волков Волкова Иванов Иванова Козлов Козлова Кузнецов Кузнецова Морозов Морозова Новиков Новикова
    Павлов Павлова Петров Петрова Попов Попова Смирнов Смирнова Соколов Соколова Фёдоров Фёдорова
""".split())

# Words that are capitalized where a sentence or heading begins, and are no names.
OTHER_WORDS = frozenset("""
    A After All Also Although And Are As At Because Before But By Can Did Do Does For From Had Has He Her Here His How I
    If In Into Is It Its My New No Not Now Of On Or Our She Since So Some That The Their Then There These They This Those
    Through To Under Was We Were What When Where Which While Who Why With Yes You Your
    Au Aux Avec Ce Ces Cette Comme Dans De Des Du Elle Elles En Est Et Il Ils Je La Le Les Leur Mais Mon Ne Notre Nous
    Ou Où Par Pas Pour Quand Que Qui Sa Se Ses Si Son Sur Un Une Vous
    Aber Alle Als Am An Auch Auf Aus Bei Bis Da Das Dass Dem Den Der Die Dies Diese Dieser Doch Du Ein Eine Einen Einer Er
    Es Für Hat Ich Ihr Im Ist Ja Mit Nach Nicht Noch Nur Oder Ohne Sein Seine Seit Sie Sind Über Um Und Unter Vom Von Vor
    War Was Wenn Wer Wie Wir Wo Zu Zum Zur
    Al Como Con Cuando Del El Ella Ellos Entre Era Es Esta Este Esto Hay Las Lo Los Más Me Mi Muy Nos Para Pero Por Porque
    Sin Sobre Su Sus También Tu Una Unos Y Ya
    В Вы Для Его Если И Из К Как Мы На Не Но Он Она Они От По При С Так Что Это Я
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September
    October November December
    Mr Mrs Ms Miss Mx Dr Prof Professor Sir Lord Lady Herr Frau Monsieur Madame Mademoiselle Mme Mlle Maître Señor Señora
    Señorita Sr Sra Srta Don Doña Saint Sankt San Santa
""".split())
